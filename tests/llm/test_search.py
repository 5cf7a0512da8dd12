"""Ranked search against the same ranking by plain joins and by a loop over all documents."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from climaframe.llm.search import BENCHMARK_SEARCH_SQL, benchmark_search_job, plan_sharing, rank_documents, terms

DOCS = "doc_id long, text string, score string"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_sql(spark, data_root, size):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{size}/{name}.parquet'")
    got = sorted(map(tuple, benchmark_search_job(spark, f"{data_root}/{size}").collect()))
    assert got == sorted(con.sql(BENCHMARK_SEARCH_SQL).fetchall())


def ranked(docs, queries, best):
    counts = [(key, Counter(terms(text and text.encode()))) for key, text, _ in docs]
    counts = [(key, tf) for key, tf in counts if tf]
    total = sum(sum(tf.values()) for _, tf in counts)
    out = []
    for item, text in queries:
        scores = []
        for key, tf in counts:
            length = 75 + 25 * sum(tf.values()) * len(counts) // total
            score = 0
            for term in terms(text and text.encode()):
                df = sum(term in other for _, other in counts)
                if tf[term]:
                    weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 12 * length))
            if score:
                scores.append((-score, key is None, key or 0))
        out += [(item, rank, None if missing else key, -score)
                for rank, (score, missing, key) in enumerate(sorted(scores)[:best], 1)]
    return out


@pytest.mark.parametrize("queries_at_once", [1000, 2])
def test_odd_rows(spark, queries_at_once):
    docs = [(1, "Red fox, RED hen; été", "x"), (2, "red\x00fox red\x7fhen", None), (3, None, None), (4, "", None), (5, " .,- ", None),
            (6, "a fox", None), (7, "a fox", None), (7, "a fox", None), (None, "a fox", None), (8, "Été été fox " * 5000, None)]
    queries = [(1, "red fox red"), (2, "fox hen a"), (2, "été Été"), (3, None), (4, "?!"), (5, "unheard of"), (None, "a fox hen")]
    got = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id int, text string"),
                         best=4, queries_at_once=queries_at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, ranked(docs, queries, 4)))


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert rank_documents(docs, queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []


def test_plan_adds_up_each_query_and_shares_common_parts():
    queries = [Counter(q.split()) for q in ("a b c d", "a b c e", "a b f", "g", "a a b", "")]
    plan = plan_sharing(queries)
    names = {number: term for term, number in plan.vocabulary.items()}

    def spelled(node: int) -> Counter:
        if node < len(plan.leaves):
            term, times = plan.leaves[node]
            return Counter({names[term]: times})
        left, right = plan.sums[node - len(plan.leaves)]
        return spelled(left) + spelled(right)

    assert [sum(map(spelled, nodes), Counter()) for nodes in plan.queries] == queries
    assert len(plan.sums) == 2  # a + b, then a + b + c

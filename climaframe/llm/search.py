"""Ranked lexical search of many queries at once, with shared parts of queries scored once."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from climaframe.llm.common import stage
from climaframe.sources.panels import read_input

QUERIES_AT_ONCE = 1000
CELLS_AT_ONCE = 1 << 23  # partial scores that a task holds at a time

# In UTF-8, terms are runs of ASCII letters, digits and all bytes of other characters.
SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, A-Z lower-cased; none for null."""
    return text.lower().translate(SEPARATORS).split() if text else []


# ---------------------------------------------------------------------------
# The sharing plan
# ---------------------------------------------------------------------------


@dataclass
class SharingPlan:
    """How to add up the scores of all queries, shared parts once.

    Nodes 0 to len(leaves) - 1 are (term number, times that a query repeats it); each later
    one is the sum of the two nodes in ``sums``. ``queries`` has the nodes that make up each query.
    """

    vocabulary: dict[bytes, int]
    leaves: list[tuple[int, int]]
    sums: list[tuple[int, int]]
    queries: list[list[int]]


def plan_sharing(queries: list[Counter]) -> SharingPlan:
    """Mine the sets of terms that queries share.

    Again and again, the pair of nodes that most queries contain becomes a node of its own in
    all of them, until no two queries share a pair. Of equally frequent pairs, the one made
    of the earliest nodes goes first, so the plan depends on the queries alone.
    """
    vocabulary: dict[bytes, int] = {}
    numbers: dict[tuple[int, int], int] = {}
    parts = [{numbers.setdefault((vocabulary.setdefault(term, len(vocabulary)), times), len(numbers))
              for term, times in query.items()} for query in queries]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for q, nodes in enumerate(parts):
        for pair in combinations(sorted(nodes), 2):
            holders[pair].add(q)
    agenda = [(-len(found), pair) for pair, found in holders.items() if len(found) > 1]
    heapq.heapify(agenda)
    sums: list[tuple[int, int]] = []
    while agenda:
        count, pair = heapq.heappop(agenda)
        found = holders[pair]
        if len(found) != -count:  # earlier sums took some of its queries
            if len(found) > 1:
                heapq.heappush(agenda, (-len(found), pair))
            continue
        node = len(numbers) + len(sums)
        sums.append(pair)
        grown = set()
        for q in list(found):
            parts[q] -= set(pair)
            for other in parts[q]:
                for old in pair:
                    holders[min(old, other), max(old, other)].discard(q)
                holders[other, node].add(q)
                grown.add((other, node))
            parts[q].add(node)
        found.clear()
        for new in grown:
            if len(holders[new]) > 1:
                heapq.heappush(agenda, (-len(holders[new]), new))
    return SharingPlan(vocabulary, list(numbers), sums, [sorted(nodes) for nodes in parts])


# ---------------------------------------------------------------------------
# Postings, statistics and scores
# ---------------------------------------------------------------------------


def query_postings(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """For each text with a term: ``key``, its number of terms, and the numbers and counts of those in ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, counts = [], [], []
            for value in batch.column(1):
                found = terms(value.as_py())
                tally = Counter(found)
                known = tally.keys() & vocabulary.keys()
                sizes.append(len(found))
                ids.append([vocabulary[t] for t in known])
                counts.append([tally[t] for t in known])
            whole = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], [key, "size", "terms", "counts"])
            yield whole.filter(pa.array([size > 0 for size in sizes], pa.bool_()))

    rows = docs.select(key, F.col(text).cast("binary"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, size bigint, terms array<int>, counts array<int>")


def _term_weights(postings: DataFrame, documents: int, terms_known: int) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2df + 1))) for each term of the vocabulary."""
    weights = np.zeros(terms_known, dtype=np.int64)
    found = (postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
             .select("term", F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))))
    for term, weight in found.toLocalIterator():
        weights[term] = weight
    return weights


class Ranking:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.found: list[list[tuple]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, dtype=np.int64)  # a lower score cannot enter

    def add(self, scores: np.ndarray, query: int, keys: pa.Array) -> None:
        """``scores`` has one query's score for each of the documents ``keys``."""
        hits = np.flatnonzero(scores >= self.least[query])
        if not len(hits):
            return
        if len(hits) > 4 * self.best:  # keep ties: the keys decide between them
            hits = hits[scores[hits] >= np.partition(scores[hits], -self.best)[-self.best]]
        new = [(-score, key is None, key) for score, key in zip(scores[hits].tolist(), keys.take(pa.array(hits)).to_pylist())]
        kept = self.found[query] = heapq.nsmallest(self.best, self.found[query] + new,
                                                   key=lambda hit: hit[:2] if hit[1] else hit)
        if len(kept) == self.best:
            self.least[query] = -kept[-1][0]


def _scores(postings: DataFrame, plan: SharingPlan, weights: np.ndarray, documents: int, total: int, best: int,
            key: str) -> DataFrame:
    """The ``best`` documents of each query within each partition, as (query, key, score)."""
    leaf_term, leaf_times = (np.array(side, dtype=np.int64) for side in zip(*plan.leaves))
    kind = postings.schema[key].dataType.simpleString()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, key_type = Ranking(len(plan.queries), best), pa.null()
        rows_at_once = max(1, CELLS_AT_ONCE // (len(plan.leaves) + len(plan.sums) + len(weights)))
        for whole in batches:
            key_type = whole.column(0).type
            for first in range(0, whole.num_rows, rows_at_once):
                keys, size, ids, counts = whole.slice(first, rows_at_once).columns
                length = 100 - 25 + (25 * size.to_numpy() * documents) // total
                row = np.repeat(np.arange(len(keys)), ids.value_lengths().to_numpy(zero_copy_only=False))
                ids, tf = ids.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                parts = np.zeros((len(weights), len(keys)), dtype=np.int64)
                parts[ids, row] = weights[ids] * ((1_000_000_000 * tf) // (1000 * tf + 12 * length[row]))
                partial = np.empty((len(plan.leaves) + len(plan.sums), len(keys)), dtype=np.int64)
                partial[:len(plan.leaves)] = parts[leaf_term] * leaf_times[:, None]
                for node, (left, right) in enumerate(plan.sums, len(plan.leaves)):
                    np.add(partial[left], partial[right], out=partial[node])
                for query, nodes in enumerate(plan.queries):
                    if nodes:
                        ranking.add(partial[nodes].sum(axis=0), query, keys)
        rows = [(query, hit[2], -hit[0]) for query, hits in enumerate(ranking.found) for hit in hits]
        if rows:
            query, found, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(found, key_type),
                                              pa.array(score, pa.int64())], ["query", key, "score"])

    return postings.mapInArrow(rank, f"query int, `{key}` {kind}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 20, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text",
                   queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``best`` documents for each query by a BM25-like score in integers.

    Returns ``query_key``, rank (from 1), ``key`` and score; only scores above 0 count, and of
    equal ones the smaller key goes first, a null key last. A query without terms, or with none that
    any document has, gives no row. Each row of either table counts for itself, also where keys repeat.

    Queries go in blocks of ``queries_at_once``. For each, the documents are reduced to their
    counts of the block's terms; the sets of terms that queries share are then scored once for
    each document and reused by every query that has them. Each task keeps no more than the
    best documents of each query.
    """
    rows, blocks = queries.select(query_key, F.col(query_text).cast("binary")).toLocalIterator(), []
    while block := list(islice(rows, queries_at_once)):
        plan = plan_sharing([Counter(terms(query[1])) for query in block])
        if not plan.vocabulary:
            continue
        postings = stage(query_postings(docs, plan.vocabulary, key, text), "search-postings")
        documents, total = postings.agg(F.count("*"), F.sum("size")).first()
        if not documents:
            continue
        found = _scores(postings, plan, _term_weights(postings, documents, len(plan.vocabulary)),
                        documents, total, best, key)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last(key))
        keys = F.array(*[F.lit(query[0]) for query in block]).cast(f"array<{queries.schema[query_key].dataType.simpleString()}>")
        blocks.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
                      .select(F.get(keys, F.col("query")).alias(query_key), "rank", key, "score"))
    if not blocks:
        kinds = [queries.schema[query_key].dataType.simpleString(), docs.schema[key].dataType.simpleString()]
        return docs.sparkSession.createDataFrame([], f"`{query_key}` {kinds[0]}, rank int, `{key}` {kinds[1]}, score bigint")
    result = blocks[0]
    for block in blocks[1:]:
        result = result.unionByName(block)
    return result


def benchmark_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored documents that are lexically closest to each benchmark item."""
    return rank_documents(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


# The same ranking by plain joins, in DuckDB, over the tables documents and benchmark.
BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
counted AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w
            FROM counted, total GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN counted USING (term) JOIN sizes USING (doc_id), total
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20"""

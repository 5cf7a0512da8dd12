"""climaframe: Spark jobs for a country-by-year emissions and energy panel.

The library turns wide, release-versioned panels into a normalized warehouse,
checks its keys and references, folds it into one nested document per country
and answers trend, ranking, energy-mix, regional and year-against-year
questions from either layout.  Every job is a DataFrame-to-DataFrame function
built from Spark SQL operators, so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the shuffles.

Subpackages:

* ``sources``   - panel ingest, CSV, document collections, warehouse tables, JDBC.
* ``functions`` - small column expressions (cutting, NaN handling, JSON records).
* ``operators`` - reusable relational building blocks (latest versions,
  unpivot, keep-first, nesting, constraint checks).
* ``plans``     - the jobs: table builders, reports, document jobs, audits,
  warehouse refresh and export.
* ``streaming`` - Structured Streaming ingest of panel releases.
"""

__version__ = "0.1.0"

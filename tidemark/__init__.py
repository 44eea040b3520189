"""tidemark: market time-series analytics and strategy backtesting on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators over long tables
(ticks, daily closes, orders, portfolio holdings) and a set of jobs in
:mod:`tidemark.plans` that read a folder of Parquet tables and produce reports.

Subpackages:

* :mod:`tidemark.sources`   - readers and writers (CSV ticks, price stores, vendor quotes,
  instrument masters, portfolio documents).
* :mod:`tidemark.functions` - column-level helpers (price validity, exact units, formats).
* :mod:`tidemark.operators` - series construction, indicators, signals, orders, ledgers,
  risk metrics and portfolio roll-ups.
* :mod:`tidemark.plans`     - end-to-end jobs, one per report, taking ``(spark, data_dir)``.
* :mod:`tidemark.streaming` - Structured Streaming versions of ingest, signals, ledger, alerts.
"""

__version__ = "0.1.0"

"""flowcast: daily fund-flow analytics and forecasting on Spark.

The library turns a per-user ledger of money-market fund purchases and
redemptions, plus market series and a holiday calendar, into gap-free daily
series, derives calendar, holiday, lag, rolling, same-weekday, as-of market,
structure and trend features, scores simple and learned predictors, and
forecasts every series recursively.

Layout:

* ``flowcast.sources``   typed feed readers, the date spine, stored tables.
* ``flowcast.functions`` column expressions (date parsing, guarded ratios,
  star-sign normalisation, tolerance scores).
* ``flowcast.operators`` ``DataFrame -> DataFrame`` operators; series
  operators take ``keys`` so one call handles many series.
* ``flowcast.plans``     the batch jobs (ingest, features, modelling) and one
  function per named report, each taking ``(spark, data_dir)``.
* ``flowcast.streaming`` Structured Streaming ingest and monitors.
"""

__version__ = "0.1.0"

"""riskloom: credit-risk analytics as Spark DataFrame jobs.

The package profiles applicant and repayment tables, cleans and labels them,
builds model features, trains and compares class-weighted MLlib classifiers,
scores web-form requests in batch or as a stream, audits the application
database's declared rules and summarises load-test logs.

Layout:

* ``sources``    -- table readers (Parquet with file order, headered CSV), sinks
* ``functions``  -- Column-level helpers (years, encodings, status codes, rules)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``models``     -- feature scaling, class weights, training, metrics, bundles
* ``streaming``  -- Structured Streaming jobs over the request and history feeds
* ``plans``      -- the named jobs, each taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

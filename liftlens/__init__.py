"""liftlens: brand-lift measurement on Spark.

Survey answers are matched to ad impression logs by viewer address; each
respondent's first answer per study is labelled exposed or control by whether
one of the study's ads had reached them by answer time, and the labelled
respondents feed response-rate, exposure, funnel and lift reports.

Every job is a DataFrame plan over Parquet inputs.  Subpackages:

* ``functions``  column expressions (log-time parsing, rates, statistics)
* ``sources``    declared schemas, table reads, sinks and write modes
* ``operators``  the relational building blocks (studies, responses,
                 impressions, attribution)
* ``plans``      the reports and jobs built from the operators
* ``streaming``  Structured Streaming ingestion and incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

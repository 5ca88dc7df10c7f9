"""clinicflow: outpatient appointment reporting and nightly extracts on Apache Spark.

Subpackages:

- ``functions``: column expressions (title case, service keys, dates, windows);
- ``operators``: DataFrame operators (detail, summary, audits, feed windows);
- ``sources``: readers and writers (tables, CSV, workbooks, extracts, publishing);
- ``plans``: end-to-end runs (nightly report, extracts, backfills);
- ``streaming``: incremental refresh of published results from landed data;
- ``jobs``: one entry point per report, taking a session and a tables folder.
"""

__version__ = "0.1.0"

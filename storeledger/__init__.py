"""storeledger: a Spark engine for branch sales reports.

Raw seller reports (PDF text) and detailed sales workbooks, delivered several
times a day for many store branches, are landed in a Bronze layer, structured
into Silver tables (one row per sale, attributed to seller and branch) and
merged into Gold history tables by replacing whole business days, so that
intraday reloads and corrections never double count.

Subpackages:

* ``functions``  -- column expressions (branch slugs, object keys, money and
  date typing, header normalisation, whitespace handling).
* ``sources``    -- landing tables, Bronze payloads and the partitioned
  Silver/Gold storage.
* ``operators``  -- DataFrame -> DataFrame building blocks (report line
  classification, replace-by-day merge, workbook schema inference, ...).
* ``plans``      -- the jobs and reports built from the operators.
* ``streaming``  -- Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"

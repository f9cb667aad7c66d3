"""coastharm: harmonise coastal contaminant monitoring measurements on Spark.

The library turns two kinds of delivery into one standard long table of
contaminant concentrations in fish:

* a paged feature service that returns one measurement per feature
  (``plans.long``), and
* a city spreadsheet with one row per pooled sample and one column per
  analyte (``plans.wide``).

Every step is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function so
that Catalyst sees the whole plan.  Sub-packages:

``functions``  column expressions: vocabularies, dates, text, reprojection
``operators``  table operators: filters, joins, reshaping, statistics, reports
``sources``    readers and writers: CSV, workbooks, paged GeoJSON responses
``plans``      end-to-end harmonisation plans built from the operators
``streaming``  Structured Streaming versions of the landing and merge jobs
``jobs``       ready-to-run jobs that read a folder of Parquet tables
"""

__version__ = "0.1.0"

"""cohortlens: PySpark operators and jobs for cohort and risk-factor analytics.

The package cleans raw visit records (projection, deduplication, skew-aware
imputation), profiles columns, bins measures into bands, compares groups,
computes correlations and linear fits, and builds the tables behind common
statistical charts (histograms, densities, box summaries, bootstrap
intervals).  Every operator is a DataFrame -> DataFrame transformation built
from Spark's own expressions, so Catalyst plans it and the work is spread over
the cluster.

Layout:

* ``functions``  - column expressions (rounding, NaN handling, text parsing)
* ``sources``    - table readers, CSV scan and sink, stored-table reuse
* ``operators``  - generic operators that know nothing about the study
* ``plans``      - the study's analyses, each a job of ``(spark, base_dir)``
* ``streaming``  - the continuous intake load
"""

__version__ = "0.1.0"

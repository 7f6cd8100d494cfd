"""cohortscope: cohort comparison over feature sets, on Spark.

The library reads a wide subject-by-gene expression matrix, its header line and a
catalogue of gene clusters, and answers the questions a differential-expression
study asks of them: which clusters differ most between Alzheimer's cases and
unimpaired controls, what the supporting statistics are, how the raw matrix is
laid out and how dirty it is, and how to export it per cohort.

Every job is a chain of DataFrame transformations; the wide matrix is melted into
long cells only where a job needs cells, and the small fixed tables (header and
catalogue) are broadcast only after their size has been checked.
"""

from cohortscope.sources.tables import Inputs, load_inputs

__all__ = ["Inputs", "load_inputs"]

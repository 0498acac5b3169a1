"""tallyflow: visitor-log, text and table jobs written as Spark DataFrame plans.

Every job is a function from DataFrames (or a data folder) to a DataFrame, so
Spark's optimizer plans, prunes and distributes all of the work.

Subpackages:

* ``functions`` - column expressions (tokenising, field splitting, hashes,
  date parsing) that stay inside the JVM.
* ``sources`` - readers for the raw inputs: text, delimited files, JSON,
  wide-column cell exports, saved tables.
* ``operators`` - reusable relational building blocks: ranking, joins and
  cogroup, mergeable aggregates, layout, sampling, hierarchy walks.
* ``plans`` - the end-to-end jobs over the visit log, text, people,
  employees, cells and terms.
* ``streaming`` - incremental versions of the jobs on Structured Streaming.

``python -m tallyflow`` runs a job from the command line (see ``cli``).
"""

__version__ = "0.1.0"

"""shelfspark: retail supply-chain analytics on Apache Spark.

The library labels store/item/days out of stock from sales gaps and relabels
a bounded number of them, profiles and checks raw feeds, keeps dimensions
with stable surrogate keys, de-duplicates facts and loads dated feeds.
Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans and distributes the work.

Packages:

* ``functions`` - column expressions (dates, keys, text, tie-breaks).
* ``sources`` - readers for tables, delimited feeds and dated folders.
* ``operators`` - the relational operators of each subject area.
* ``sinks`` - partitioned and delimited writers.
* ``plans`` - runnable jobs that read tables, run operators and write.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""quarry: DataFrame jobs for text corpora, ledgers, time series, graphs and reports on Spark.

Every job is a function of DataFrames (or of a session and a folder of Parquet
tables) that returns a DataFrame.  The work is declared with the public
DataFrame/SQL API so Catalyst can prune columns, push filters into the scan and
choose join strategies; nothing is collected to the driver except bounded
metadata such as "is the frontier empty".

Subpackages:

* ``sources``   - table, CSV and text readers, and file sinks
* ``functions`` - column expressions (tokenising, dates, money, tags, DNA)
* ``operators`` - reusable DataFrame operators (distributed ranking, frontier
  loops over graphs, correlation matrices, histograms, ...)
* ``plans``     - the jobs themselves, one function per report or query
* ``streaming`` - incremental versions of the counting jobs
"""

__version__ = "0.1.0"

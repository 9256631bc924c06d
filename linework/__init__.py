"""linework: batch and streaming analytics on line-based text, graph and matrix files, on Spark.

Three families of jobs share one design: raw lines are parsed into typed DataFrames
(quarantining malformed lines), every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions, and writers format results back into the line formats.

* text: tokenize, word counts and their variants (per file, per day, inverted index, ...)
* graph: friend lists, the follower index and the common friends of every pair of people
* matrix: sparse integer matrices in coordinate form, transpose, products and summaries
"""

__version__ = "0.1.0"

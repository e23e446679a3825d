"""crawlsim: web-crawl archive processing and title similarity search on Spark.

The library loads WARC and WET records into tables, rebuilds the archive text
that line- and delimiter-based title extractors read, cleans and tokenizes page
titles, trains and applies word vectors, and answers exact (and approximate)
cosine top-k questions over page title vectors.

Everything is a function from DataFrame to DataFrame (or Column to Column), so
Catalyst plans the work; Python runs on executors only for dense vector
scoring, where NumPy scores Arrow batches.
"""

__version__ = "0.1.0"

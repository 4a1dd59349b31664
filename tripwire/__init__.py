"""tripwire: Spark-native detection of exploits and bots in game event logs.

Raw player actions become per-minute behaviour vectors; rules, k-means
models and a dense autoencoder score those vectors in batch or with
Structured Streaming, and investigation helpers drill from a suspicious
cluster down to the events behind it.

Layout:
    sources    declared table schemas, message parsing, sinks and model storage
    functions  column-expression builders (time grain, z-scores, model scoring)
    operators  DataFrame -> DataFrame building blocks
    plans      runnable jobs over a folder of tables, one per report
    streaming  the same features, rules and verdicts on unbounded input
"""

__version__ = "0.1.0"

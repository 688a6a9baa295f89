"""eventide: stream analytics on Spark DataFrames and Structured Streaming.

The package re-expresses a catalogue of event-stream computations (running
aggregates, time and count windows, Top-N, window/interval/lookup/changelog
joins, keyed state with expiry, late-data handling and replay-safe sinks) as
Spark jobs.  Every operator has a batch form over whole tables; operators whose
result depends on arrival order take an explicit ``seq`` column instead of
relying on the order rows happen to be read in.

Layout:

* ``eventide.sources``   - table and message readers with declared schemas.
* ``eventide.functions`` - column expressions (strict parsing, tokens, time).
* ``eventide.operators`` - DataFrame-in, DataFrame-out operators.
* ``eventide.sinks``     - keyed upsert tables, key-value hashes, fan-out.
* ``eventide.streaming`` - restartable stream jobs built on the operators.
* ``eventide.plans``     - the named jobs, each a function ``(spark, folder)``.
"""

__version__ = "0.1.0"

"""tierhouse: a layered sales warehouse on Spark.

Raw CSV extracts of a CRM and an ERP system are parsed into typed bronze tables, cleaned into silver
tables, joined into a gold star schema (two dimensions, one fact) and summarised into sales reports.
A quality module turns every check into a table of findings.

Packages:
    functions   Column expressions (code decoding, date decoding, amount repair, key cleaning).
    operators   DataFrame operators (latest row per key, version closing, dense positions,
                lookups, null-aware anti-joins, multiset comparison).
    sources     Input readers: the given tables and the raw CSV extract lines.
    sinks       Publishing tables atomically into a warehouse folder, with an audit log.
    plans       The layer builds, reports and checks, plus the end-to-end refresh.
    llm         Preparing text corpora and chats for language-model training.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans"]

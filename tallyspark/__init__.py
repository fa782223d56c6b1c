"""tallyspark: Spark jobs for chat-driven business bots.

The package turns the raw tables of several small business bots (a CRM, a
licence and virtual-machine desk, a budget ledger, a flower shop, a contract
checker, an issue bot and a retrieval-augmented question answerer) into
reports, keyed table updates and model-ready inputs.  Every job is a plain
function over DataFrames, so Spark's optimizer plans the whole job.

Layout:

* ``sources``    readers for the landed tables, CSV exports and document folders
* ``functions``  column expressions (labels, amounts, numbers, vectors, JSON)
* ``operators``  reusable DataFrame operators (keyed writes, ordered scans,
                 chunking, retrieval, batch inference)
* ``plans``      the business jobs, one module per domain
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

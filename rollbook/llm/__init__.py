"""Operators that prepare text for training language models.

Shared conventions: documents are a DataFrame with `doc_id` and `text` columns. Null text is treated
as empty, text is never truncated, and empty input produces empty output.
Operators select the columns they need before adding any, so extra columns cannot cause name collisions.
Intermediate tables are written under `spark.checkpoint.dir` and survive executor loss.
"""

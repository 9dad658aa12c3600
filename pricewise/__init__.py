"""pricewise: trade-promotion price audits against rate cards, on Spark.

Promotion exports and rate-card grids land as tables; every promotion line
gets a mechanic, a judged price, a period and a quarter, is looked up in the
allowed prices of its product group, and receives a verdict under one of four
rule profiles.  Summaries, data-quality checks and run metadata follow.
"""

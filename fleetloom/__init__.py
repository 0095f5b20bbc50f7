"""Fleet analytics on Spark: builds curated tables, safety records and audits from raw vehicle feeds."""

__version__ = "0.1.0"

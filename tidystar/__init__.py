"""Turn raw CSV deliveries into clean, validated, normalized and audited tables with Spark."""

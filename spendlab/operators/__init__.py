"""DataFrame-to-DataFrame operators: spend aggregates, metrics, audits, budget history, scenarios, ranking."""

"""Reusable DataFrame operators: engagement rollup, inbox statistics, CRM
matching, upserts and payload batches, comment maps, skew-safe ranking and
top-k, connected components and the triage model."""

"""Output sinks: tables, the audit trail and the per-environment folder layout."""

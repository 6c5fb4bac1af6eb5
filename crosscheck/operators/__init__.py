"""DataFrame-to-DataFrame operators: validation, reconciliation, reports, profiles, lineage, derivations."""

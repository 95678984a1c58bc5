"""Models trained on the audit trail."""

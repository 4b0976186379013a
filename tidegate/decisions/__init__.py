"""PASS, HOLD or REJECT decisions from features: rules, hold review, audit logging and alerts."""

"""Models trained on the ledger to complement or replace the fixed rules."""

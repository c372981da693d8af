"""Inputs: table readers, ledger version resolution, settings, sheet rows."""

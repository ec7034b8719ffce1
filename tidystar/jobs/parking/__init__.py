"""Parking meter extracts: cleaning, the relational model, merges and history."""

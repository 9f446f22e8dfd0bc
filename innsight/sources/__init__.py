"""Inputs and outputs: raw extract reads, CSV staging and committed-part tables."""

"""Readers of the pipeline's inputs: landing envelopes, saved responses, seed files,
literal lookups and the calendar."""

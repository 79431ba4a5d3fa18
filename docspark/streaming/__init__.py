"""Incremental, checkpointed forms of the stages and of running aggregates. Every query runs
with ``availableNow`` (process what is there, then stop) so a scheduler can start it again;
its checkpoint makes the next start resume where it stopped."""

"""Checkpointed streaming jobs that consume a topic or a folder of incoming exports."""

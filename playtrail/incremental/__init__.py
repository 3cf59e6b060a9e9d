"""Tables maintained incrementally from batches of new listens and profile updates.

Applying a batch is idempotent. When rerun with the same ``output_dir``, a job resumes from its
first incomplete batch. Without an ``output_dir``, it uses a scratch directory.
"""

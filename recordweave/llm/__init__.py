"""Preparing documents and embeddings for training language models, as Spark jobs.

Each module holds one operator with its own general interface and the job that
applies it to the tables of a location (``documents``, ``embeddings``,
``labels``).  Operators read only the columns they name, so extra columns never
clash, and they take whole texts and whole tables.
"""

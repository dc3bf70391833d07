"""Jobs that prepare text for training language models.

Each module holds one operator with its own general interface; ``queries``
applies the operators to the corpus tables of a folder (``documents``,
``benchmark``, ``pages``, ``conversations``, ``embeddings``, ``labels``).
Nothing else in the package imports this subpackage.
"""

"""Preparation of text corpora for training language models.

Independent of the sensor jobs: nothing outside this subpackage imports it.
``queries`` holds one job per operator over the stored ``documents``,
``labels`` and ``embeddings`` tables; every other module is an operator that
takes and returns DataFrames.
"""

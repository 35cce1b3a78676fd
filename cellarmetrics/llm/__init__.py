"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents and works on whole texts;
``corpora`` holds the jobs that run them over a folder of tables.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the DataFrame jobs that apply it to whole
tables; :mod:`nearrepeat.llm.jobs` lists the jobs. Nothing outside this
subpackage imports it.
"""

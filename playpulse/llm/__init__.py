"""Operations that turn a document corpus into language-model training data.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables of a data folder. Texts may be null, empty or very long, keys may repeat,
and extra columns are ignored or passed through; each operator says what it
returns in those cases.
"""

"""Operations that prepare text corpora for language-model training, one module per operation.

All of them take and return DataFrames and process every row whole. Python code runs in Arrow
batches inside tasks; Spark partitions, shuffles and recovers the work.
"""

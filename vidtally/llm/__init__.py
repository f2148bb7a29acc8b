"""Operations for preparing language-model training data: duplicate removal, token counting and
encoding, quality scoring, source mixing, text extraction from web pages, and exact vector search.

Each module holds one operation as DataFrame functions, and a ``*_job(spark, folder)`` function
that applies it to a whole table of a folder."""

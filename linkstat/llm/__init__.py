"""Operations for preparing language-model training data.

Every module holds one operator that takes and returns DataFrames:

* ``quality`` -- rule cascade that rejects unfit documents.
* ``simhash`` -- near-duplicate groups by SimHash fingerprint distance.
* ``substrings`` -- removal of word passages that repeat anywhere in a corpus.
* ``decontamination`` -- documents that hold passages of benchmark items.
* ``bpe`` -- byte-pair encoding and decoding with a given vocabulary.
* ``conversation_repair`` -- order of roles in conversations, with the fewest edits.
* ``token_store`` -- token ids in binary files with an index by document key.
* ``token_alignment`` -- which tokens of two tokenizers belong together.
* ``language_model`` -- Kneser-Ney model of a corpus and text scores.
* ``language_id`` -- language of a text from known words and letter groups.
* ``url_filter`` -- allow and block decisions for page addresses.
* ``html_text`` -- main text of web pages.
* ``sharding`` -- stable assignment of rows to shards.

``components`` links pairs into groups, ``tables`` reads inputs,
``shared_arrays`` maps files, ``word_memory`` remembers words, and
``jobs`` applies each operator to a folder of tables.
"""

"""corpusflow: the data work of a large OCR and NLP campaign over scanned articles, as Spark jobs.

``plans`` holds one job per query, each a function of a session and the folder
of input tables; ``sources``, ``operators``, ``sinks``, ``streaming`` and
``plugins`` hold the DataFrame-to-DataFrame building blocks they are made of.
"""

"""gridlens: power-distribution network reporting on Apache Spark.

Operators (``gridlens.operators``) are DataFrame-to-DataFrame steps; reports
(``gridlens.plans``) compose them; ``gridlens.sources`` reads and stores
tables; ``gridlens.functions`` holds the calendar and classification rules;
``gridlens.streaming`` keeps reports current from arriving files.
"""

__version__ = "0.1.0"

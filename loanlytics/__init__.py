"""loanlytics: credit-decision analytics on Spark.

Turns applicant records and monthly repayment histories into labelled
feature tables, profiles and encodes them, trains and evaluates MLlib
classifiers, and scores scoring requests in batch or as a stream into a
queryable decision log.
"""

__version__ = "0.1.0"

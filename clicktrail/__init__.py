"""clicktrail: search-analytics models and reports on Apache Spark.

Raw search, click and custom-event logs become staged views, a visit timeline, search
sessions, user profiles and reporting marts; the same functions answer click-through,
top-user and top-document questions and check the models against declared column rules.
"""

__version__ = "0.1.0"

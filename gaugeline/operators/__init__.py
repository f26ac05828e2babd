"""DataFrame -> DataFrame building blocks.

Analytics take the reading as a ``Column``, so one function serves the JSON,
derived-column and typed layouts; the caller picks where the value comes from.
"""

"""The hospital's business logic, expressed as DataFrame transformations.

``raw`` arguments map each table in ``wardline.schema`` to its typed, uncleaned DataFrame.
"""

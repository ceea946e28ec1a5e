"""Machine learning models.

Each model module provides ``train``, which publishes the model as a warehouse table, and ``score``, which
needs only that table and the sources. Training is distributed, and scoring uses plain column arithmetic.
"""

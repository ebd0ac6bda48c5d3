"""A bronze / silver / gold data lake for marketplace data, with reports and models built on it."""

__version__ = "0.1.0"

"""Reports implemented as DataFrame transformations.

``log`` is a decoded log (see :mod:`topupwatch.sources.decoding`) and ``provinces`` is the code-to-name
lookup. Every report validates its own input and does not deduplicate records unless documented
otherwise. Province-level reports drop unknown codes and merge codes that share a name.
"""

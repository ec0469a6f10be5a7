"""WARC web archives, with an index for looking up a URL's captures in a few small reads.

Tasks read and write the files directly through ``pyarrow.fs``, since Spark has no data source for byte
ranges. The archive folder must be accessible to Arrow from every executor.
"""

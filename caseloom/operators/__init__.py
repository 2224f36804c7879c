"""DataFrame transforms, each of which handles any number of datasets at once.

Building a large column expression takes thousands of JVM calls, so static expressions are
cached.
"""

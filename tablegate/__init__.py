"""tablegate: a Spark-native data-quality gate for batch table deliveries.

Tables are typed by column-name convention, checked in a single scan against
declarative rule suites, and reported as a long-format violations table. A
gate decides whether a delivery is published, rejected, or published without
its bad rows. See the README for the layout of the package.
"""

__version__ = "0.1.0"

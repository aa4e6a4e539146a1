"""chemledger: Spark jobs that curate and analyse a chemical-substance regulation inventory.

The library turns raw spreadsheet text into vocabularies and fact tables, merges new
substance lists into the inventory with identifier-based entity resolution and
rollback, classifies every substance against hazard endpoints from its regulatory
evidence, and prepares stratified, class-balanced training sets.

Every operator is a function from DataFrames to DataFrames; ``chemledger.plans``
holds the runnable jobs that read an inventory folder and return or publish results.
"""

__all__ = ["schemas", "session"]

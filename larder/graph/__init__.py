"""The property graph: node and edge types, their derivation from exports, and their storage."""

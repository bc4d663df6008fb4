"""Plans that compose each domain's operators into a pipeline.

A plan exposes its steps as DataFrame attributes, each built lazily on first access. Queries read a single step. Jobs
read several and declare their common upstream steps as shared, so that those are computed only once.
"""

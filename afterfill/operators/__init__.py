"""DataFrame transformations. Fund, broker and date are columns, so one call processes all of them.

``relational`` contains the generic building blocks; each of the other packages applies them to one business domain.
"""

"""Pure-Python reference implementation of the business rules, used to verify the Spark jobs.

It shares no logic with the library and imports only the layouts' header lists from it.
"""

from tests.bruteforce.holdings import Holdings
from tests.bruteforce.inbox import Inbox
from tests.bruteforce.mail import Mail
from tests.bruteforce.month_end import MonthEnd


class BruteForce(Holdings, MonthEnd, Mail, Inbox):
    """Exposes the expected rows of each query as a property of the same name."""

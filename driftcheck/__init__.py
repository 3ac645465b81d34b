"""driftcheck: audit the action dependencies of CI workflows at corpus scale.

Every public function is DataFrame in, DataFrame out.  Landed API responses,
a packed corpus of checked-out workflow files and the Markdown PR ledger go in;
usage, findings, rewritten files, proposals and ledger updates come out.  No
network call is made anywhere: fetching and submitting stay outside the
library.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""Reference SQL kept beside the code it describes.

Each `<name>.sql` file states, in plain SQL over the delivered tables (under
their own names), what the job of the same name returns. The test suite runs
it in an independent engine and compares the rows with the Spark job's. A line
`-- include <file>` stands for the text of a `.part.sql` file beside it, which
holds the common table expressions that several files begin with.
"""

import re
from importlib import resources


def reference_sql(package: str, name: str) -> str:
    folder = resources.files(package)
    return re.sub(r"^-- include (\S+)$", lambda found: folder.joinpath(found[1]).read_text().rstrip(),
                  folder.joinpath(f"{name}.sql").read_text(), flags=re.MULTILINE)

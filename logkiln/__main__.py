import sys

from logkiln.cli import main

sys.exit(main())

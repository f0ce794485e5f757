import sys

from evenbooks.cli import main

sys.exit(main())

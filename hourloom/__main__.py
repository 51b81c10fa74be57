import sys

from hourloom.cli import main

sys.exit(main())

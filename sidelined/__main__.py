import sys

from sidelined.cli import main

sys.exit(main())

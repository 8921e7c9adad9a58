import sys

from bandwatch.cli import main

sys.exit(main())
